"""Named queries over a folder that holds the landing and warehouse tables as NAME.parquet.

Each query takes (spark, data_dir) and returns a DataFrame. Queries never modify the folder: those that
run a job use a trial warehouse and return the job's output from there.
"""

from datetime import UTC, datetime

from backhaul.operators.mail import WorkbookDecoder

# Default run timestamp for queries, fixed so that results are reproducible.
AS_OF = datetime(2026, 11, 1, tzinfo=UTC)

# Optional workbook decoder for queries; None reads workbooks as JSON.
Decoder = WorkbookDecoder | None
