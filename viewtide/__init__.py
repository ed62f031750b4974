"""viewtide: hourly page-view analytics on Spark.

Parses hourly page-view dumps into typed rows, removes blacklisted pages or
whole domains, totals views and response bytes per page, and reports the most
viewed pages of every domain for every hour -- as one distributed plan over a
whole range of hours, as a restartable backfill that writes hourly reports, or
as files arrive on a stream.
"""

__all__ = ["jobs"]
