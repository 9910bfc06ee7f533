"""Service analytics: departures, headway regularity, run times and prediction revisions."""
