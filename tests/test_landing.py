"""Tests for reading and parsing landed responses. All bodies, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime

import pytest

from headsign.model.feeds import LINES, TIMETABLE
from headsign.model.tables import RESPONSES
from headsign.sources.landing import LandingZone
from headsign.sources.responses import parse_responses, parse_responses_with_shapes
from tests.builders import (
    at,
    call,
    make_df,
    line,
    lines_body,
    responses,
    timetable_body,
)
from tests.compare import collect_sorted_rows

VALID_LINES_BODY = lines_body(line("A", "Parc"), line("B", "Lac"))


def test_body_must_be_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{VALID_LINES_BODY}]",
        VALID_LINES_BODY[:-1],
        VALID_LINES_BODY + "}",
        VALID_LINES_BODY + "]",
    ]
    malformed += [
        VALID_LINES_BODY + VALID_LINES_BODY,
        f"{VALID_LINES_BODY},{VALID_LINES_BODY}",
        VALID_LINES_BODY.replace('"', "'"),
        '{"a": NaN}',
        "<html>",
    ]
    missing_path = [
        "{}",
        '{"LinesDelivery": {"AnnotatedLineRef": null}}',
        VALID_LINES_BODY.lower(),
    ]
    valid = [f"\n {VALID_LINES_BODY}\n", '{"LinesDelivery": {"AnnotatedLineRef": []}}']
    response_rows = responses([*malformed, *missing_path, *valid]) * 2

    parsed = parse_responses(make_df(spark, RESPONSES, response_rows), LINES)
    expected = [(body, "malformed") for body in malformed]
    expected += [(body, "missing_path") for body in missing_path]
    invalid_rows = collect_sorted_rows(parsed.faulty, "response_id", "body", "problem")
    assert [row[1:] for row in invalid_rows] == expected
    assert parsed.fault_count == len(expected)
    assert collect_sorted_rows(parsed.records, "position", "line_ref") == [
        ([0], "A"),
        ([1], "B"),
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    body = lines_body(line("A", "Parc", line_hidden="no"), line("B", "Lac"))
    records_df = parse_responses(
        make_df(spark, RESPONSES, responses([body])), LINES
    ).records
    assert collect_sorted_rows(records_df, "line_name", "line_hidden") == [
        ("Lac", False),
        ("Parc", None),
    ]


def build_modified_timetable_body(**transforms):
    """Build a single-call timetable body, applying each transform to the JSON field it names."""

    def apply_transforms(fields):
        return {
            name: transforms.get(name, lambda x: x)(value)
            for name, value in fields.items()
        }

    return json.dumps(
        json.loads(timetable_body([call("GARE", 10)]), object_hook=apply_transforms),
        indent=1,
    )


def test_object_in_place_of_array_parses_as_single_element_array(spark):
    array_fields = TIMETABLE.record_path[1:-1]
    bodies = [
        build_modified_timetable_body(
            **dict.fromkeys(array_fields[:count], lambda x: x[0])
        )
        for count in range(4)
    ]
    bodies.append(
        build_modified_timetable_body(
            **{
                array_fields[2]: lambda x: x[0],
                array_fields[1]: lambda x: [{}, None, *x],
            }
        )
    )
    parsed = parse_responses_with_shapes(
        make_df(spark, RESPONSES, responses(bodies)), TIMETABLE
    )
    object_level_counts = enumerate([0, 1, 2, 3, 1], start=1)
    assert collect_sorted_rows(parsed.records) == [
        (n, 1, k, *call("GARE", 10).values()) for n, k in object_level_counts
    ]
    assert not parsed.fault_count


def test_unexpected_shape_in_record_path_is_quarantined(spark):
    transforms = [
        lambda _: 7,
        lambda _: "none",
        lambda _: "",
        lambda x: [x],
        lambda x: [True, x],
    ]
    bodies = [
        build_modified_timetable_body(**{field: transform})
        for field in TIMETABLE.record_path
        for transform in transforms
    ]
    bodies.append(build_modified_timetable_body(EstimatedCalls=lambda x: x[0]))
    parsed = parse_responses(make_df(spark, RESPONSES, responses(bodies)), TIMETABLE)
    invalid_rows = collect_sorted_rows(parsed.faulty, "response_id", "body", "problem")
    assert [body for _, body, _ in invalid_rows] == bodies
    assert invalid_rows[-1][2] == "unexpected_shape"
    assert parsed.records.isEmpty()


def test_reads_json_layout_with_one_body_per_file(spark, tmp_path):
    folder = tmp_path / "line_responses.json"
    folder.mkdir()
    indented_body = json.dumps(json.loads(VALID_LINES_BODY), indent=2)
    received_at = datetime(2024, 6, 1, 6, tzinfo=UTC)
    for name in ("0017.json", "retry.json"):
        (folder / name).write_text(indented_body)
        os.utime(folder / name, (received_at.timestamp(),) * 2)

    rows = collect_sorted_rows(LandingZone(spark, str(tmp_path), "json").read(LINES))
    assert {row[1:] for row in rows} == {
        (received_at.replace(tzinfo=None), indented_body)
    }
    assert len({row[0] for row in rows} - {17}) == 1


def test_reads_jsonl_layout(spark, tmp_path):
    envelope = {
        "response_id": 4,
        "received_at": at(0.0001).isoformat(),
        "body": VALID_LINES_BODY,
    }
    (tmp_path / "line_responses.jsonl").write_text(json.dumps(envelope) + "\n")
    assert collect_sorted_rows(
        LandingZone(spark, str(tmp_path), "jsonl").read(LINES)
    ) == [(4, at(0.0001), VALID_LINES_BODY)]


def test_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="csv"):
        LandingZone(spark, "anywhere", "csv")
