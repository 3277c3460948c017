"""Default run parameters of the jobs.

The landed tables cover 2026-03-02 to 2026-03-29; a nightly run over them
happens at the following midnight, and next-day forecasts are for that
date. Pass ``as_of`` / ``target_date`` explicitly for any other run.
"""

DEFAULT_AS_OF = "2026-03-30 00:00:00"
DEFAULT_TARGET_DATE = "2026-03-30"
