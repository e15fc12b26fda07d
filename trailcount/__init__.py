"""trailcount: Spark jobs for visitor counters, parking lots, weather and centre calendars.

Every public function is either a column expression (``trailcount.functions``), a
``DataFrame -> DataFrame`` operator (``trailcount.operators``), a loader for landed
tables (``trailcount.sources``), a whole job over a folder of tables
(``trailcount.plans``) or a Structured Streaming job (``trailcount.streaming``).
"""

__all__ = ["catalog", "storage", "session"]
