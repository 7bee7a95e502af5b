"""Binding the text and label columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _find(columns: list[str], *names: str) -> str | None:
    lowered = {}
    for c in columns:
        lowered.setdefault(c.lower(), c)
    for name in names:
        if name in lowered:
            return lowered[name]
    return None


def resolve_columns(df: DataFrame, text_col: str | None = None,
                    label_col: str | None = None) -> DataFrame:
    """Rename the corpus's text and label columns to ``text`` and ``label``.

    The text column is ``text`` in any case, else ``statement``, else the
    first column; the label column is ``label``, else ``status``, else the
    second column.  Explicit names override the search.  Every other
    column keeps its name, position and values.
    """
    cols = df.columns
    text_col = text_col or _find(cols, "text", "statement") or cols[0]
    label_col = label_col or _find(cols, "label", "status") or cols[1]
    out = []
    for c in cols:
        if c == text_col:
            out.append(F.col(f"`{c}`").alias("text"))
        elif c == label_col:
            out.append(F.col(f"`{c}`").alias("label"))
        elif c.lower() in ("text", "label"):
            # A column that would collide with the bound names keeps its data
            # under a suffixed name.
            out.append(F.col(f"`{c}`").alias(f"{c}_orig"))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def select_text(df: DataFrame) -> DataFrame:
    """The one text input of a scoring table, as strings with null as ''.

    Takes the column named ``text`` when there is one, else the only
    column; any other shape is an error.
    """
    name = _find(df.columns, "text")
    if name is None:
        if len(df.columns) != 1:
            raise ValueError(f"expected one text column, got columns: {df.columns}")
        name = df.columns[0]
    return df.select(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias("text"))
