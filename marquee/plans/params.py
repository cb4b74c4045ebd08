"""Default run parameters of the jobs: the reporting window and the run timestamp."""

REPORT_START = "2026-03-01"
REPORT_END = "2026-06-01"
COMPUTED_AT = "2026-06-02 00:00:00"
# An earlier refresh, computed only from records the topic held by then.
EARLY_CUTOFF = "2026-05-01 00:00:00"
EARLY_END = "2026-04-30"
LATE_START = "2026-04-15"
TRENDING_TODAY = "2026-05-31"
SCAN_START, SCAN_END = "2026-04-01", "2026-04-07"
SCAN_TYPES = ("VIEW_STARTED", "VIEW_FINISHED")
