"""Published builds. Each release is a commit log entry recording a build ID and its parameters.

The build directory holds all eight models, plus their raw input tables or pointers to those tables.
"""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.sources.files import RawTableCatalog
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.tables import open_table
from tallyhouse.warehouse.models import DIMENSIONS_AND_FACTS, MODELS, Warehouse

# Parameters that dimensions and facts depend on. Marts may depend on any parameter.
STAR_SCHEMA_PARAMS = {"today", "calendar_start", "calendar_end"}


def get_build_dir(output_dir: str, build_id: str) -> str:
    return f"{output_dir}/builds/{build_id}"


def publish_release(
    spark: SparkSession, output_dir: str, build_id: str, params: Params
) -> None:
    """Commit a completed build as the latest release, making it visible to readers."""
    entry = {"build": build_id, "settings": _serialize_params(params)}
    if (release_log := CommitLog(spark, f"{output_dir}/releases")).latest != entry:
        release_log.add(entry)


def get_latest_release(spark: SparkSession, output_dir: str) -> dict[str, Any] | None:
    return CommitLog(spark, f"{output_dir}/releases").latest


def read_stored_models(spark: SparkSession, build_dir: str) -> dict[str, DataFrame]:
    return {name: open_table(spark, build_dir, name).read() for name in MODELS}


def read_published_models(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the models of the latest published build, keyed by name."""
    return read_stored_models(spark, _get_published_build(spark, output_dir)[0])


def load_published_warehouse(
    spark: SparkSession, output_dir: str, params: Params = DEFAULT_PARAMS
) -> Warehouse:
    """Load the latest published build and its raw tables using ``params``.

    If the build used different parameters, models that may depend on them are recomputed.
    """
    build_dir, build_params = _get_published_build(spark, output_dir)
    changed_params = {
        name for name, _ in _serialize_params(params).items() ^ build_params.items()
    }
    reusable_models = (
        ()
        if changed_params & STAR_SCHEMA_PARAMS
        else DIMENSIONS_AND_FACTS if changed_params else MODELS
    )
    models = {
        name: open_table(spark, build_dir, name).read() for name in reusable_models
    }
    return Warehouse(spark, RawTableCatalog(spark, build_dir), params, **models)


def load_reporting_warehouse(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> Warehouse:
    """Load the build published in ``data_dir``, falling back to deriving models from its raw tables."""
    if get_latest_release(spark, data_dir) is None:
        return Warehouse.at(spark, data_dir, params)
    published = load_published_warehouse(spark, data_dir, params)
    # The published dimension has one row per SMB, and the card mart has the totals that reports use.
    substitutes = {"stg_smbs": "dim_smb", "card_totals": "mart_virtual_card_lifecycle"}
    models = published.stored
    models |= {
        name: models[model] for name, model in substitutes.items() if model in models
    }
    return Warehouse(spark, published.raw, params, **models)


def _get_published_build(
    spark: SparkSession, output_dir: str
) -> tuple[str, dict[str, str]]:
    if (latest := get_latest_release(spark, output_dir)) is None:
        raise FileNotFoundError(f"no build has been published in {output_dir}")
    return get_build_dir(output_dir, latest["build"]), latest["settings"]


def _serialize_params(params: Params) -> dict[str, str]:
    return {name: str(value) for name, value in asdict(params).items()}
