"""Nested-document operators: array matching, array updates and field presence.

Document stores match "any element" of an array, treat missing and null alike
under negation, and update arrays in place. Here each is a column expression
built from Spark's higher-order functions (``exists``, ``forall``, ``filter``,
``transform``), evaluated row by row inside whole-stage code generation, so the
work scales with the table and never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def elements(arr: Column) -> Column:
    """The array, with a null array read as empty."""
    return F.coalesce(arr, F.array())


def any_element(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """True when some element satisfies ``pred``; unknown counts as false."""
    return F.exists(elements(arr), lambda e: F.coalesce(pred(e), F.lit(False)))


def all_elements(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """True when every element satisfies ``pred`` (true for an empty array)."""
    return F.forall(elements(arr), lambda e: F.coalesce(pred(e), F.lit(False)))


def count_elements(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """Number of elements satisfying ``pred`` (0 for a null array)."""
    return F.size(F.filter(elements(arr), lambda e: F.coalesce(pred(e), F.lit(False))))


def not_matching(value: Column, pred: Callable[[Column], Column]) -> Column:
    """Document negation: true unless ``pred`` is true, so null and missing
    values also satisfy it."""
    return ~F.coalesce(pred(value), F.lit(False))


def contains_value(arr: Column, value: Column) -> Column:
    """Null-safe membership: false (not unknown) when absent."""
    return F.exists(elements(arr), lambda e: e.eqNullSafe(value))


def contains_all(arr: Column, values: Sequence) -> Column:
    """The array holds every one of ``values`` at least once (true for none)."""
    cond = F.lit(True)
    for v in values:
        cond = cond & contains_value(arr, F.lit(v))
    return cond


def element_at_position(arr: Column, index: int) -> Column:
    """Element at a 0-based position; negative counts from the end; null when absent."""
    if index >= 0:
        return F.get(arr, index)
    return F.try_element_at(arr, F.lit(index))


def index_of(arr: Column, value) -> Column:
    """0-based position of the first element equal to ``value``; -1 when absent."""
    return (F.array_position(elements(arr), value) - 1).cast("int")


def replace_field(arr: Column, field: str, match, value, first_only: bool) -> Column:
    """Set ``field`` to ``value`` in elements whose ``field`` equals ``match``: in
    every such element, or only the first in stored order. Null and empty arrays
    stay as they are."""
    if not first_only:
        return F.transform(arr, lambda e: F.when(e[field] == match, e.withField(field, F.lit(value))).otherwise(e))
    first = F.array_position(F.transform(arr, lambda e: e[field]), match)
    return F.transform(
        arr, lambda e, i: F.when(i + 1 == first, e.withField(field, F.lit(value))).otherwise(e)
    )


def add_to_set(arr: Column, values: Sequence) -> Column:
    """Append each of ``values`` not already present (in parameter order, each at
    most once), keeping the existing elements and their repeats."""
    base = elements(arr)
    out = base
    seen: list = []
    for v in values:
        if v in seen:
            continue
        seen.append(v)
        out = F.when(contains_value(base, F.lit(v)), out).otherwise(F.concat(out, F.array(F.lit(v))))
    return out


def pull_all(arr: Column, values: Sequence) -> Column:
    """Remove every element equal to one of ``values``; keep the rest with repeats."""
    listed = F.array(*[F.lit(v) for v in values]) if values else None
    if listed is None:
        return arr
    return F.filter(arr, lambda e: ~F.coalesce(F.array_contains(listed, e), F.lit(False)))


def pop_last(arr: Column) -> Column:
    """The array without its last element; an empty array stays empty."""
    return F.when(F.size(arr) > 0, F.slice(arr, 1, F.size(arr) - 1)).otherwise(arr)


def push_sorted(arr: Column, new: Column, position: int, sort_field: str, keep: int) -> Column:
    """Insert ``new`` at ``position``, stable-sort by ``sort_field`` descending
    with nulls last, then keep the first ``keep`` elements (push with each,
    position, sort and slice, applied in that order)."""
    base = elements(arr)
    if position > 0:
        tail = F.slice(base, position + 1, F.greatest(F.size(base), F.lit(1)))
        inserted = F.concat(F.slice(base, 1, position), F.array(new), tail)
    else:
        inserted = F.concat(F.array(new), base)
    keyed = F.transform(
        inserted,
        lambda e, i: F.struct(
            e[sort_field].isNull().alias("k0"), (-e[sort_field]).alias("k1"), i.alias("k2"), e.alias("e")
        ),
    )
    return F.slice(F.transform(F.sort_array(keyed), lambda s: s["e"]), 1, keep)


def json_value_type(variant_value: Column) -> Column:
    """The JSON type name of a variant value: number, string, boolean, null,
    object or array; null when the value is absent."""
    t = F.schema_of_variant(variant_value)
    return (
        F.when(variant_value.isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def has_key(json_text: Column, key: str) -> Column:
    """The JSON object text has ``key``, even when its value is null."""
    return F.coalesce(F.array_contains(F.json_object_keys(json_text), key), F.lit(False))


def concat_arrays(*arrays: Column) -> Column:
    """The arrays joined end to end; a null array counts as empty."""
    return F.concat(*[elements(a) for a in arrays])


def array_total(arr: Column) -> Column:
    """Sum of the non-null numeric elements (0 for an empty or null array)."""
    return F.aggregate(elements(arr), F.lit(0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
