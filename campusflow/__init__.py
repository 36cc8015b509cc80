"""campusflow: school administration analytics on Apache Spark.

The package turns the records a school keeps about people, timetables,
attendance, assessment and feeds into DataFrame jobs: trend and predictor
models with prediction intervals, contact tracing, roll compliance,
calendars, enrolment and household feeds, XML and CSV ingestion and
idempotent table maintenance.

Layout:
    sources/    readers and writers (Parquet tables, CSV, XML documents, blobs)
    functions/  column expressions (calendar parts, codes, grading scales, emails)
    operators/  reusable DataFrame operators (joins, aggregates, windows,
                models, table maintenance, graph components)
    plans/      end-to-end jobs composed from the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
