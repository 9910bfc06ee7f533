"""Load jobs: per-poll bronze, silver and gold steps, backfills, repairs and exports."""
