"""Model registry: maps model versions to rules and resolves the active versions."""

import importlib
import importlib.util
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.models import rules
from plumbline.operators.joins import collect_if_small

Rule = Callable[[DataFrame], DataFrame]

MODEL_TABLE_PREFIX = "cm_models_"
DEFAULT_VERSION = "v0_0_2"

# Required output columns for every version of a field's model. Fields are listed in the order they appear in labels.
FIELD_COLUMNS = {
    "jurisdiction": ("jurisdiction", "state", "state_fips", "county_fips"),
    "permit_dwellings": ("permit_dwellings",),
    "permit_month": ("permit_month",),
    "unit_group": ("unit_group",),
}

# The query plan grows with versions and their combinations. These overridable limits guard against misconfiguration.
MAX_ACTIVE_VERSIONS = 1_000
MAX_COMBINATIONS = 10_000


def dotted(version_name: str) -> str:
    """Convert a version name to the dotted form used in outputs, e.g. ``v0_0_2`` to ``v0.0.2``."""
    return version_name.replace("_", ".")


def table_name(field: str, version_name: str) -> str:
    """Return the output table name for a model version."""
    return f"{MODEL_TABLE_PREFIX}{field}_{dotted(version_name)}"


def active_versions(
    model_versions: DataFrame, max_versions: int = MAX_ACTIVE_VERSIONS
) -> list[tuple[str, str]]:
    """Return the distinct (field, version name) pairs marked active, sorted."""
    active_df = model_versions.filter("is_active").select("field_name", "version_name")
    rows = collect_if_small(active_df, max_versions)
    if rows is None:
        raise ValueError(
            f"more than max_versions={max_versions} model versions are active"
        )
    return sorted({tuple(row) for row in rows})


@dataclass(frozen=True)
class Model:
    """A single version of a field's model."""

    field: str
    version_name: str
    rule: Rule

    @property
    def version(self) -> str:
        return dotted(self.version_name)

    @property
    def table_name(self) -> str:
        return table_name(self.field, self.version_name)

    @property
    def columns(self) -> list[str]:
        """The output column names, with the version column last."""
        return [*FIELD_COLUMNS.get(self.field, [self.field]), f"{self.field}_version"]

    def apply(self, permits: DataFrame) -> DataFrame:
        """Add this model's output columns and version column to the permits."""
        return self.rule(permits).withColumn(
            f"{self.field}_version", F.lit(self.version)
        )


class ModelRegistry:
    """Registry of built-in and user-defined model versions.

    >>> models = ModelRegistry()
    >>> models.register("permit_dwellings", "v0_2_0", lambda permits: permits.withColumn(
    ...     "permit_dwellings", F.trim("pmt_units")))

    Jobs run that version once ``model_versions`` marks it active. A version with no registered rule
    falls back to its field's default rule.
    """

    def __init__(self) -> None:
        self._rules: dict[tuple[str, str], Rule] = {
            ("jurisdiction", DEFAULT_VERSION): rules.jurisdiction,
            ("jurisdiction", "v0_1_0"): rules.jurisdiction_without_city_prefix,
            ("permit_dwellings", DEFAULT_VERSION): rules.permit_dwellings,
            ("permit_month", DEFAULT_VERSION): rules.permit_month,
            ("unit_group", DEFAULT_VERSION): rules.unit_group,
            ("unit_group", "v0_1_0"): rules.unit_group_with_blank_as_one,
        }

    def register(self, field: str, version_name: str, rule: Rule) -> None:
        """Register a model version for a built-in or new field.

        The rule must preserve all rows and columns, and add the field's ``FIELD_COLUMNS`` or, for a new field, a
        column named after it.
        """
        if not field.isidentifier():
            raise ValueError(f"{field!r} cannot name a field")
        if (field, version_name) in self._rules:
            raise ValueError(
                f"{field} {version_name} is registered already; give a changed rule a new version"
            )
        self._rules[field, version_name] = rule

    def load(self, source: str) -> None:
        """Import a module by name or ``.py`` path and call its ``register(models)`` function with this registry.

        The module's own code is pickled by value, so it does not need to be installed on executors.
        """
        if source.endswith(".py"):
            spec = importlib.util.spec_from_file_location(
                f"model_rules_{Path(source).stem}", source
            )
            module = importlib.util.module_from_spec(spec)
            spec.loader.exec_module(module)
        else:
            module = importlib.import_module(source)
            cloudpickle.register_pickle_by_value(module)
        if not callable(getattr(module, "register", None)):
            raise ValueError(f"{source} has no function register(models)")
        module.register(self)

    def named(self, model_spec: str) -> Model:
        """Look up a model by ``field=version``. Unlike ``model_versions`` entries, it never falls back to the default."""
        field, _, version_name = model_spec.partition("=")
        if (field, version_name) not in self._rules:
            raise ValueError(
                f"no rule is registered for {model_spec}; there are {', '.join(map('='.join, self._rules))}"
            )
        return self.model(field, version_name)

    def model(self, field: str, version_name: str = DEFAULT_VERSION) -> Model:
        rule = self._rules.get((field, version_name)) or self._rules.get(
            (field, DEFAULT_VERSION)
        )
        if rule is None:
            raise ValueError(f"no rule is registered for {field} {version_name}")
        return Model(field, version_name, rule)

    def standard(self) -> list[Model]:
        """Return the default model for each built-in field."""
        return [self.model(field) for field in FIELD_COLUMNS]

    def active(
        self,
        model_versions: DataFrame,
        max_versions: int = MAX_ACTIVE_VERSIONS,
        max_combinations: int = MAX_COMBINATIONS,
    ) -> list[Model]:
        """Return the active models, ignoring fields with no registered rules."""
        fields = {field for field, _ in self._rules}
        versions = [
            (field, name)
            for field, name in active_versions(model_versions, max_versions)
            if field in fields
        ]
        return validate_model_grid(
            [self.model(field, name) for field, name in versions], max_combinations
        )


def validate_model_grid(
    models: Iterable[Model], max_combinations: int = MAX_COMBINATIONS
) -> list[Model]:
    """Deduplicate and sort the models, raising if their version combinations exceed ``max_combinations``."""
    unique_models = sorted(
        set(models), key=lambda model: (model.field, model.version_name)
    )
    if (
        count := math.prod(Counter(model.field for model in unique_models).values())
    ) > max_combinations:
        raise ValueError(
            f"the active versions make {count} combinations, over max_combinations={max_combinations}"
        )
    return unique_models


def apply_models(
    permits: DataFrame, models: Sequence[Model], keys: Sequence[str]
) -> DataFrame:
    """Apply models for different fields in a single pass and select the key columns and model outputs."""
    for model in models:
        permits = model.apply(permits)
    return permits.select(
        *keys, *[column for model in models for column in model.columns]
    )
