"""Read and write deployment sheets as CSV files, one per workspace (e.g. ``workspace-12.csv``).

Spark's CSV source applies one schema to all files, but each sheet has its own headers and column order.
Each file is therefore parsed into a grid (an array of rows), the format sheet exports already land in.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from roomair.schemas import DEPLOYMENT_SHEETS
from roomair.sources.named_files import (
    read_named_files,
    workspace_in_name,
    write_named_files,
)

# Only a cell that starts with a quote can contain commas and line breaks.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_LINE_PATTERN = rf"(?=[^\r\n])({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"


def grid_to_csv(grid: Column) -> Column:
    """Serialize a grid to CSV text, truncating or padding each row to the width of the header."""

    def quote_cell(cell: Column) -> Column:
        return concat_ws("", lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))

    def format_line(cells: Column) -> Column:
        quoted_cells = transform(
            get(grid, 0), lambda _, index: quote_cell(get(cells, index))
        )
        return concat(array_join(quoted_cells, ","), lit("\r\n"))

    return array_join(transform(grid, format_line), "")


def csv_to_grid(text: Column) -> Column:
    """Parse CSV text into a grid of cells, skipping blank lines and any byte order mark."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    def parse_line(line: Column) -> Column:
        return transform(
            regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),")),
            unquote_cell,
        )

    return transform(
        regexp_extract_all(regexp_replace(text, r"^\ufeff", ""), lit(_LINE_PATTERN)),
        parse_line,
    )


def write_sheet_files(sheets: DataFrame, output_dir: str) -> int:
    """Write each ``grid`` to a CSV file. Expects one row per workspace."""
    file_name = format_string("workspace-%d.csv", "workspace_id")
    return write_named_files(
        sheets.select(
            file_name.alias("name"), grid_to_csv(col("grid")).alias("content")
        ),
        output_dir,
    )


def read_sheet_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each CSV file as one sheet export in the ``DEPLOYMENT_SHEETS`` schema."""
    files = read_named_files(spark, [input_dir], "workspace-*.csv")
    exports = files.select(
        "file_id", workspace_in_name(), "modified_at", csv_to_grid(col("content"))
    )
    return exports.toDF(*DEPLOYMENT_SHEETS.names)
