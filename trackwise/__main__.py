"""Run one job over a folder of log tables and write or show its result.

    python -m trackwise JOB TABLES_DIR [--set NAME=VALUE ...] [--output PATH] [--show N]

``JOB`` is one of the names listed by ``python -m trackwise --list``. ``--set`` passes a
job parameter (``day``, ``tz``, ``event_name``, ``n``, ...). With ``--output`` the result is
written as Parquet at PATH (the write fails if PATH exists); otherwise ``--show`` rows are
printed. Under ``spark-submit``, ship the package with ``--py-files`` and run this file.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trackwise.plans import audience, dates, feed, payloads, probes, quality, reports, tables, users, views

JOBS = {
    "daily_pv_uv": reports.daily_pv_uv,
    "total_pv_uv": reports.total_pv_uv,
    "daily_pv_uv_series": tables.daily_pv_uv_series_table,
    "range_pv_uv": reports.range_pv_uv,
    "daily_active_users": reports.daily_active_users,
    "user_day_counts": reports.user_day_counts,
    "heavy_users": reports.heavy_users,
    "daily_new_users": reports.daily_new_users,
    "approx_daily_uv": reports.approx_daily_uv,
    "approx_range_uv": reports.approx_range_uv,
    "empty_tag_probe": probes.empty_tag_probe,
    "empty_tag_rows": probes.empty_tag_rows,
    "tag_probe_per_day": probes.tag_probe_per_day,
    "tag_state_summary": probes.tag_state_summary,
    "pv_uv_by_tag": probes.pv_uv_by_tag,
    "range_pv_uv_by_tag": probes.range_pv_uv_by_tag,
    "experiment_daily_users": probes.experiment_daily_users,
    "tag_arm_balance": probes.tag_arm_balance,
    "tag_rollout": probes.tag_rollout,
    "tag_crossover_users": probes.tag_crossover_users,
    "event_variants": users.event_variants,
    "topup_scores": users.topup_scores,
    "visit_paths": users.visit_paths,
    "experiment_intervals": users.experiment_intervals,
    "rolling_active_users": audience.rolling_active_users,
    "event_user_overlap": audience.event_user_overlap,
    "traffic_anomalies": audience.traffic_anomalies,
    "payload_version_changes": payloads.payload_version_changes,
    "track_log_history": feed.track_log_history,
    "epoch_to_timestamp": dates.epoch_to_timestamp,
    "text_epoch_to_timestamp": dates.text_epoch_to_timestamp,
    "epoch_to_date": dates.epoch_to_dates,
    "event_dates": dates.event_dates,
    "text_to_date": dates.client_text_dates,
    "parse_date": dates.arrival_dates,
    "run_stamp": dates.run_stamp,
    "late_arrivals": dates.late_arrivals,
    "client_clock_skew": dates.client_clock_skew,
    "json_validate": payloads.json_validate,
    "json_path": payloads.json_path,
    "json_entries": payloads.json_entries,
    "json_key_inventory": payloads.json_key_inventory,
    "payload_columns": payloads.payload_columns,
    "epoch_cast": quality.epoch_cast,
    "epoch_quality": quality.epoch_quality,
    "retry_duplicates": quality.retry_duplicates,
    "retry_free_pv_uv": quality.retry_free_pv_uv,
    "event_name_pairs": quality.event_name_pairs,
    "combined_log": tables.combined_log,
    "track_log_by_day": tables.track_log_by_day,
    "payload_quarantine": tables.payload_quarantine,
    "track_log_ingest": feed.track_log_ingest,
    "track_log_upsert": feed.track_log_upsert,
    "daily_series_refresh": feed.daily_series_refresh,
    "user_sessions": users.user_sessions,
    "topup_funnel": users.topup_funnel,
    "user_retention": users.user_retention,
    "experiment_readout": users.experiment_readout,
    "log_scan": views.log_scan,
    "log_project": views.log_project,
    "filter_event": views.filter_event,
    "filter_day": views.filter_day,
    "filter_empty_tag": views.filter_empty_tag,
    "filter_conjunction": views.filter_conjunction,
    "log_union": views.log_union,
    "event_pv": views.event_pv,
    "event_uv": views.event_uv,
    "log_limit": views.log_limit,
}


def job_arguments(fn, settings: list[str]) -> dict:
    """Keyword arguments for ``fn`` from ``NAME=VALUE`` texts, typed like the defaults."""
    params = inspect.signature(fn).parameters
    out = {}
    for item in settings:
        name, sep, value = item.partition("=")
        if not sep or name not in params or name in ("spark", "tables_dir"):
            known = ", ".join(p for p in params if p not in ("spark", "tables_dir")) or "none"
            raise SystemExit(f"unknown parameter {item!r}; this job takes: {known}")
        default = params[name].default
        out[name] = int(value) if isinstance(default, int) and not isinstance(default, bool) else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trackwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding track_log, user_log, track_log_feed")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--output", help="write the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a tables folder")
    fn = JOBS[args.job]
    kwargs = job_arguments(fn, args.set)
    spark = SparkSession.builder.appName(f"trackwise-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
