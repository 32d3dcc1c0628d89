"""Declarative column specs and the rule registry.

A spec is an ordered list of columns, each with a source path, an optional
transformation, a type and an optional validation rule, in the same shape as the JSON
configs the loader reads::

    {"temp_c": {"mapping": "current.temp_c", "data_type": "FLOAT",
                "transformation": null, "validation": "validate_temperature_celsius"}}

A mapping that starts with ``<array>[].`` reads from the current element of that array,
so a spec with such paths yields one row per element.  The mappings ``city_key``,
``batch_id`` and ``load_dt`` read the lineage columns.  :func:`apply_column_spec` turns a
spec into one ``select`` of native expressions, so a new table needs configuration only.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import validate as V
from meteoflow.functions.coerce import SPARK_TYPES, coerce
from meteoflow.functions.jsonvalue import get_path, json_path, kind_of_schema, text_of
from meteoflow.functions.scalars import extract_date_text

log = logging.getLogger(__name__)

LINEAGE_MAPPINGS = ("city_key", "batch_id", "load_dt")

Rule = Callable[[Column], Column]


def _transform_extract_date(value: Column) -> Column:
    """Variant in, variant out: the text before the first space of a JSON string."""
    return extract_date_text(text_of(value)).cast("variant")


# Transformations run on the raw JSON value (variant in, variant out), before coercion.
TRANSFORMATIONS: dict[str, Rule] = {
    "extract_date": _transform_extract_date,
}

# Validations run on the coerced, typed value.  Date and minute parsing already happen
# in coercion, so the date and timestamp validators keep every parsed value.
VALIDATIONS: dict[str, Rule] = {
    "validate_latitude": V.valid_latitude,
    "validate_longitude": V.valid_longitude,
    "validate_temperature_celsius": V.valid_celsius,
    "validate_temperature_fahrenheit": V.valid_fahrenheit,
    "validate_humidity": V.valid_humidity,
    "validate_timezone": V.valid_timezone,
    "validate_date": lambda c: c,
    "validate_timestamp": lambda c: c,
    "validate_boolean": lambda c: c,
}


def register_rule(name: str, fn: Rule, kind: str = "validation") -> None:
    """Register a user rule by name so a spec can refer to it.

    ``kind='validation'`` rules take and return the typed column; ``kind='transformation'``
    rules take and return the raw VARIANT value.  A user may register a pandas UDF here,
    at the cost of leaving generated code for that column.
    """
    registry = VALIDATIONS if kind == "validation" else TRANSFORMATIONS
    registry[name] = fn


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    mapping: str
    data_type: str
    transformation: str | None = None
    validation: str | None = None

    @property
    def array_path(self) -> str | None:
        if "[]." in self.mapping:
            return self.mapping.split("[].", 1)[0]
        return None

    @property
    def element_path(self) -> str:
        return self.mapping.split("[].", 1)[1] if "[]." in self.mapping else self.mapping

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES.get(self.data_type.upper(), "string")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def array_path(self) -> str | None:
        paths = {c.array_path for c in self.columns if c.array_path}
        if len(paths) > 1:
            raise ValueError(f"spec {self.name} reads from more than one array: {sorted(paths)}")
        return next(iter(paths), None)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema_ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)

    @classmethod
    def from_mapping(cls, name: str, config: Mapping[str, Mapping]) -> "TableSpec":
        cols = tuple(
            ColumnSpec(col, cfg["mapping"], cfg.get("data_type") or "STRING",
                       cfg.get("transformation"), cfg.get("validation"))
            for col, cfg in config.items()
        )
        return cls(name, cols)

    @classmethod
    def from_json(cls, name: str, text: str) -> "TableSpec":
        return cls.from_mapping(name, json.loads(text))


def resolve_rule(name: str | None, registry: Mapping[str, Rule], overrides: Mapping[str, Rule] | None) -> Rule | None:
    if not name:
        return None
    if overrides and name in overrides:
        return overrides[name]
    if name in registry:
        return registry[name]
    log.warning("unknown rule %r in column spec; values are left unchanged", name)
    return None


def _object_of(col: ColumnSpec) -> tuple[bool, str]:
    """The object that holds a column's value: whether it is in the array's element, and its path."""
    return bool(col.array_path), col.element_path.rpartition(".")[0]


def _shared_objects(columns: Iterable[ColumnSpec]) -> dict[tuple[bool, str], list[str]]:
    """The objects that several values are read from, with the keys of these values.

    Keys that differ only in case are left out, as a struct's fields can't be told apart by it.
    """
    keys: dict[tuple[bool, str], set[str]] = {}
    for col in columns:
        keys.setdefault(_object_of(col), set()).add(col.element_path.rpartition(".")[2])
    plain = {at: sorted(k for k in found if k.isidentifier() and sum(k.lower() == other.lower() for other in found) == 1)
             for at, found in keys.items()}
    return {at: found for at, found in plain.items() if len(found) > 1}


def _leaf(col: ColumnSpec, record: Column, element: Column | None, opened: Mapping[tuple[bool, str, str], Column], rules) -> Column:
    """The raw (transformed) VARIANT a spec column reads."""
    value = opened.get((*_object_of(col), col.element_path.rpartition(".")[2]))
    if value is None:
        value = get_path(element if (col.array_path and element is not None) else record, col.element_path)
    transform = resolve_rule(col.transformation, TRANSFORMATIONS, rules)
    return transform(value) if transform is not None else value


def _typed(col: ColumnSpec, value: Column, kind: Column | None, rules) -> Column:
    typed = coerce(value, col.data_type, kind=kind)
    validator = resolve_rule(col.validation, VALIDATIONS, rules)
    if validator is not None:
        typed = validator(typed)
    return typed.cast(col.spark_type).alias(col.name)


def apply_column_spec(records: DataFrame, spec: TableSpec, *, record_col: str = "record",
                      city_key_col: str = "location_id", batch_id: str | Column | None = None,
                      load_dt=None, keep: list[str] | None = None,
                      rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """Apply a spec to city records (one VARIANT per row in ``record_col``).

    A spec that reads from an array gives one row per element, with ``day_index`` from 0
    in array order; a missing or empty array gives no rows.  Bad values become NULL and
    never drop a row.  ``keep`` names input columns carried in front of the spec columns.

    The plan has several projections: every object is opened once, as looking up a path searches
    its keys again, every leaf's schema and JSON kind are found once, and the coercions read them.
    """
    keep = list(keep or [])
    lineage = {
        "city_key": F.col(city_key_col),
        "batch_id": batch_id if isinstance(batch_id, Column) else F.lit(batch_id).cast("string"),
        "load_dt": load_dt if isinstance(load_dt, Column) else F.lit(load_dt).cast("timestamp_ntz"),
    }
    array_path = spec.array_path
    record = F.col(record_col)
    carried = list(dict.fromkeys(keep + [city_key_col]))
    if array_path:
        source = records.select(
            *list(dict.fromkeys(carried + [record_col])),
            F.posexplode(F.try_variant_get(get_path(record, array_path), "$", "array<variant>"))
            .alias("day_index", "_element"))
        element = F.col("_element")
        carried = carried + ["day_index"]
    else:
        source, element = records, None
    leaves = {i: c for i, c in enumerate(spec.columns) if c.mapping not in LINEAGE_MAPPINGS}
    shared = _shared_objects(leaves.values())
    objects = source.select("*", *[
        F.try_variant_get(element if in_array else record, json_path(path), f"struct<{', '.join(f'`{k}`: variant' for k in keys)}>").alias(f"_o{n}")
        for n, ((in_array, path), keys) in enumerate(shared.items())])
    opened = {(*at, k): F.col(f"_o{n}")[k] for n, (at, keys) in enumerate(shared.items()) for k in keys}
    extracted = objects.select(*carried, *[_leaf(c, record, element, opened, rules).alias(f"_v{i}") for i, c in leaves.items()])
    schemas = extracted.select("*", *[F.schema_of_variant(f"_v{i}").alias(f"_s{i}") for i in leaves])
    kinds = schemas.select("*", *[kind_of_schema(F.col(f"_s{i}")).alias(f"_k{i}") for i in leaves])
    out = []
    for i, c in enumerate(spec.columns):
        if i in leaves:
            out.append(_typed(c, F.col(f"_v{i}"), F.col(f"_k{i}"), rules))
        else:
            out.append(lineage[c.mapping].cast(c.spark_type).alias(c.name))
    head = keep + (["day_index"] if array_path else [])
    return kinds.select(*head, *out)
