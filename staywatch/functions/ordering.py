"""SQL expressions for comparing whole rows and searching sorted arrays."""

from __future__ import annotations

from collections.abc import Sequence

from staywatch.functions.expressions import quoted


def nulls_last_struct(columns: Sequence[str]) -> str:
    """Build a struct that sorts by the given columns in order, with nulls last.

    Its ``min`` selects a group's first row with a regular aggregate, which allows partial
    aggregation before the shuffle and works in streaming queries. Each column is available as a
    struct field of the same name.
    """
    fields = (
        f"{name} IS NULL AS _null{i}, {name}"
        for i, name in enumerate(map(quoted, columns))
    )
    return f"struct({', '.join(fields)})"


def count_at_or_below(sorted_array: str, size: int, value: str) -> str:
    """Count the elements <= ``value`` in an ascending array of length ``size`` by binary search."""
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(max(size, 1).bit_length()))
    )
    return f"""aggregate(array({strides}), 0, (_found, _stride) ->
        IF(try_element_at({sorted_array}, _found + _stride) <= {value}, _found + _stride, _found))"""
