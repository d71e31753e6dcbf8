"""Command line: run a named batch report over a folder of tables and write it.

    python -m ordertally.report order_totals --tables /data/orders --out /data/out/order_totals
    python -m ordertally.report --list

The result is written as Parquet (or CSV/JSON with ``--format``) to a new
path; an existing path is never overwritten.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertally.plans import (
    archive, catalogue, changelog, forecast, lateness, messages, order_history, partners, sql_access, store, totals)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "decode_order_messages": messages.decode_order_messages,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "bad_message_counts": messages.bad_message_counts,
    "partition_offset_audit": messages.partition_offset_audit,
    "topic_minute_throughput": messages.topic_minute_throughput,
    "region_code_audit": messages.region_code_audit,
    "resent_order_report": messages.resent_order_report,
    "read_order_topics": messages.read_order_topics,
    "item_order_share_top20": messages.item_order_share_top20,
    "order_totals": totals.order_totals_per_second,
    "order_totals_export": totals.order_totals_epoch_seconds,
    "order_totals_minute": totals.order_totals_per_minute,
    "order_totals_delimited_key": totals.order_totals_with_delimited_key,
    "order_totals_deduplicated": totals.order_totals_deduplicated,
    "unified_order_totals": totals.unified_order_totals,
    "minute_revenue_weighted": totals.minute_revenue_weighted,
    "hourly_region_sales": totals.hourly_region_sales,
    "daily_shop_sales": totals.daily_shop_sales,
    "top_items_per_region_day": totals.top_items_per_region_day,
    "item_minute_series": totals.item_minute_series,
    "flash_sale_minutes": totals.flash_sale_minutes,
    "rowkey_collision_audit": totals.rowkey_collision_audit,
    "groups_corrected_late": totals.groups_corrected_late,
    "unstorable_totals": totals.unstorable_totals,
    "decode_archive_lines": archive.decode_archive_lines,
    "archive_file_summary": archive.archive_file_summary,
    "archive_order_totals": archive.archive_order_totals,
    "republish_archive_orders": archive.republish_archive_orders,
    "archive_backfill_minute": archive.archive_backfill_minute,
    "archive_backfill_to_store": archive.archive_backfill_to_store,
    "store_vs_archive_diff": archive.store_vs_archive_diff,
    "orders_with_catalogue": catalogue.orders_with_catalogue,
    "price_mismatch_report": catalogue.price_mismatch_report,
    "unknown_item_orders": catalogue.unknown_item_orders,
    "shop_mismatch_orders": catalogue.shop_mismatch_orders,
    "compact_served_changes": changelog.compact_served_changes,
    "snapshot_as_of_batch": changelog.snapshot_as_of_batch,
    "changelog_batch_summary": changelog.changelog_batch_summary,
    "changelog_monotonic_check": changelog.changelog_monotonic_check,
    "rollup_from_changes": changelog.rollup_from_changes,
    "narrow_changes_for_store": changelog.narrow_changes_for_store,
    "expenditure_rounding_loss": changelog.expenditure_rounding_loss,
    "store_hourly_rollup": store.store_hourly_rollup,
    "store_top_shops_day": store.store_top_shops_day,
    "shard_serving_table": store.shard_serving_table,
    "clustered_serving_table": store.clustered_serving_table,
    "levelled_serving_table": changelog.levelled_serving_table,
    "trace_orders_in_store": sql_access.trace_orders_in_store,
    "store_lookup_by_shop_time": store.store_lookup_by_shop_time,
    "store_lookup_by_region_item": store.store_lookup_by_region_item,
    "store_keys_in_changelog": store.store_keys_in_changelog,
    "store_rowkey_audit": store.store_rowkey_audit,
    "jdbc_upsert_changes": store.jdbc_upsert_changes,
    "lateness_histogram": lateness.lateness_histogram,
    "future_timestamp_orders": lateness.future_timestamp_orders,
    "lateness_quantiles": lateness.lateness_quantiles,
    "approx_basket_quantiles": lateness.approx_basket_quantiles,
    "approx_distinct_items_per_region_hour": lateness.approx_distinct_items_per_region_hour,
    "approx_heavy_hitter_items": lateness.approx_heavy_hitter_items,
    "watermark_loss_report": lateness.watermark_loss_report,
    "decode_partner_messages": messages.decode_partner_messages,
    "partner_orders_intake": partners.partner_orders_intake,
    "build_order_history": order_history.build_order_history,
    "missing_order_ids": order_history.missing_order_ids,
    "replay_coverage": order_history.replay_coverage,
    "migrate_store_to_wide": store.migrate_store_to_wide,
    "region_demand_forecast": forecast.region_demand_forecast,
}


def run_report(spark: SparkSession, name: str, tables_dir: str, out: str,
               file_format: str = "parquet") -> None:
    """Run report ``name`` over ``tables_dir`` and write it to the new path ``out``."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; use --list")
    REPORTS[name](spark, tables_dir).write.mode("errorifexists").format(file_format).save(out)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one report (or list them)."""
    p = argparse.ArgumentParser(description="Run a named order report over a folder of tables")
    p.add_argument("name", nargs="?", help="report name (see --list)")
    p.add_argument("--tables", help="folder holding the tables as <name>.parquet")
    p.add_argument("--out", help="new path for the result")
    p.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    p.add_argument("--list", action="store_true", help="list the reports and exit")
    a = p.parse_args(argv)
    if a.list:
        for name, fn in REPORTS.items():
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {first}")
        return
    if not (a.name and a.tables and a.out):
        p.error("name, --tables and --out are required")
    from ordertally.session import build_session
    run_report(build_session("ordertally-report"), a.name, a.tables, a.out, a.format)


if __name__ == "__main__":
    main()
