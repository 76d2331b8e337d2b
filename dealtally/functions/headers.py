"""Normalize spreadsheet headers to column names: ``Net New ACV (USD)`` to ``net_new_acv_usd``.

Empty headers are named by position, and duplicates are suffixed with their prior occurrence count.
The bookings export has two ``Type`` headers: the deal type, then the lead source.

There are two implementations: one on Python lists, for the columns of a single table, and one on
array columns, for many delivered files at once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    when,
)

from dealtally.functions.csv_text import evaluate_once

# Bookings column renames, as (old name, index to start searching from, new name).
_TYPE_RENAMES = (("type", 0, "opp_type"), ("type_1", 1, "type"))


def normalize_columns(headers: Sequence[str]) -> list[str]:
    """Convert headers to snake_case column names."""
    labels = [
        header or f"Unnamed: {position}" for position, header in enumerate(headers)
    ]
    prior_counts = [
        labels[:position].count(label) for position, label in enumerate(labels)
    ]
    suffixed = [
        f"{label}.{count}" if count else label
        for label, count in zip(labels, prior_counts)
    ]
    return [
        "_".join(re.findall(r"\w+", label.lower())).strip("_") for label in suffixed
    ]


def resolve_duplicate_headers(names: Sequence[str]) -> list[str]:
    """Rename the two ``Type`` columns in bookings to ``opp_type`` and ``type``."""
    resolved = list(names)
    for old, start_index, new in _TYPE_RENAMES:
        if old in resolved[start_index:]:
            resolved[resolved.index(old, start_index)] = new
    return resolved


def column_names(headers: Column, is_bookings: Column) -> Column:
    """Normalize each file's header array and resolve the duplicate ``Type`` in bookings files."""
    names = evaluate_once(headers, _normalize_array)
    for rename in _TYPE_RENAMES:
        names = _rename_first(names, *rename, where=is_bookings)
    return names


def _normalize_array(headers: Column) -> Column:
    def fill_empty_header(header: Column, position: Column) -> Column:
        return when(header == "", format_string("Unnamed: %d", position)).otherwise(
            header
        )

    def normalize_labels(labels: Column) -> Column:
        def normalize_label(label: Column, position: Column) -> Column:
            prior_count = size(
                F.filter(F.slice(labels, 1, position), lambda x: x == label)
            )
            suffixed = concat_ws(
                ".", label, when(prior_count > 0, prior_count.cast("string"))
            )
            return btrim(
                regexp_replace(lower(suffixed), r"[^\p{L}\p{N}_]+", "_"), lit("_")
            )

        return transform(labels, normalize_label)

    return evaluate_once(transform(headers, fill_empty_header), normalize_labels)


def _rename_first(
    names: Column, old: str, start_index: int, new: str, where: Column
) -> Column:
    def apply_rename(name_array: Column) -> Column:
        matches = transform(
            name_array, lambda name, i: (name == old) & (i >= start_index)
        )
        return transform(
            name_array,
            lambda name, i: when(
                where & (name == old) & (array_position(matches, True) == i + 1), new
            ).otherwise(name),
        )

    return evaluate_once(names, apply_rename)
