"""Temporary views that expose the stored tables of both feeds to SQL under fixed names.

Each view is a snapshot of its table at the time the view was registered.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from varve.plans.posts.history import PostsHistory
from varve.plans.posts.landing import PostsLanding
from varve.plans.posts.stored import audit_target
from varve.plans.travel.daily import TravelWarehouse
from varve.plans.travel.files import scan_stage
from varve.plans.travel.maintenance import audit_history, reconcile_latest
from varve.sources.deliveries import list_staged_files


def build_travel_views(warehouse: TravelWarehouse) -> dict[str, DataFrame]:
    """Build views of every layer from staging to latest state, plus pending rows and audit failures."""
    stage = warehouse.stage
    raw_target = warehouse.area
    dimensions = warehouse.dimensions
    history_df = dimensions.read_history()
    latest_df = dimensions.read_latest()
    stage.create_if_missing()
    staged_files_df = list_staged_files(stage.spark, stage.path)
    return {
        "travel_staged_files": staged_files_df,
        "travel_stage": scan_stage(staged_files_df, warehouse.settings.csv_format),
        "travel_loaded_files": raw_target.loaded_files.read(),
        "travel_rejected_lines": raw_target.rejected.read(),
        "travel_raw": raw_target.raw.read(),
        "travel_waiting": raw_target.raw.read_after(dimensions.history.last_batch_id()),
        "travel_late_rows": dimensions.read_late(),
        "travel_withdrawn_rows": dimensions.withdrawn.read(),
        "travel_history": history_df,
        "travel_latest": latest_df,
        "travel_history_faults": audit_history(history_df),
        "travel_latest_faults": reconcile_latest(history_df, latest_df),
    }


def build_posts_views(
    landing: PostsLanding, history: PostsHistory
) -> dict[str, DataFrame]:
    """Build views of the raw and history tables, their quarantines, and the refresh run log."""
    target_df = history.read()
    return {
        "posts_failed_responses": landing.failed.read(),
        "posts_unparsable_bodies": landing.unparsable.read(),
        "posts_raw": landing.raw.read(),
        "posts_waiting": history.waiting(landing.raw),
        "posts_set_aside": history.set_aside.read(),
        "posts_target": target_df,
        "posts_target_faults": audit_target(target_df),
        "posts_refresh_runs": history.runs.read(),
    }


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in its session."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
