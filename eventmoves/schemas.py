"""Fixed schemas of the typed tables, as Spark DDL.

Inputs are read with these schemas and never inferred: a folder named
``quote=8000030`` must stay the text ``'8000030'``.
"""

from __future__ import annotations

PRICES_DDL = "quote STRING, date DATE, close DOUBLE, adjClose DOUBLE"
RELEASES_DDL = "quote STRING, releaseDate DATE, qtr INT"
MOVE_DDL = "STRUCT<start: DATE, end: DATE, amount: DOUBLE>"

# Columns of a flat report, in written order; ``quote`` becomes the folder.
REPORT_COLUMNS = [
    "qtr",
    "relDate",
    "bMoveStart",
    "bMoveEnd",
    "bMove",
    "aMoveStart",
    "aMoveEnd",
    "aMove",
]
REPORT_DDL = (
    "quote STRING, qtr INT, relDate DATE, bMoveStart DATE, bMoveEnd DATE, bMove DOUBLE, "
    "aMoveStart DATE, aMoveEnd DATE, aMove DOUBLE"
)
