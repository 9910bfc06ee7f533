-- The term that the statements of the corpus queries share.
WITH whole_texts AS (
  SELECT doc_id, coalesce(text, '') AS text FROM documents
)
