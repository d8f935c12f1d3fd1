"""Named queries of the library, for the command line and for tests.

Each entry takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from tideline.plans import behavior, carts, courses, functions, orders, roster, words

QUERIES = {
    # behaviour log
    "hot_products": behavior.hot_products,
    "window_count": behavior.window_count,
    "window_top_n": behavior.window_top_n,
    "top_n_report": behavior.top_n_report_query,
    "filter_equals": behavior.filter_equals,
    "hourly_category_views": behavior.hourly_category_views,
    "hot_categories": behavior.hot_categories,
    "next_viewed": behavior.next_viewed,
    "user_retention": behavior.user_retention,
    "dedup_behavior": behavior.dedup_behavior,
    "ingest_behavior": behavior.ingest_behavior,
    "behavior_rejects": behavior.behavior_rejects,
    "union_all": behavior.union_all,
    "late_data_drop": behavior.late_data_drop,
    "late_rows": behavior.late_rows,
    "hourly_visitors": behavior.hourly_visitors,
    "session_count": behavior.session_count,
    "text_scan": behavior.text_scan,
    "conversion_funnel": behavior.conversion_funnel,
    # carts and buys
    "tumbling_join": carts.tumbling_join,
    "sliding_join": carts.sliding_join,
    "session_join": carts.session_join,
    "interval_join": carts.interval_join,
    "window_left_join": carts.window_left_join,
    "window_cogroup": carts.window_cogroup_query,
    "pair_join": carts.pair_join,
    "pair_join_waiting": carts.pair_join_waiting,
    "repeat_buyers": carts.repeat_buyers,
    # orders
    "ingest_order_items": orders.ingest_order_items,
    "ingest_order_deliveries": orders.ingest_order_deliveries,
    "unmatched_order_rows": orders.unmatched_order_rows,
    "order_overview": orders.order_overview,
    # roster
    "load_dimension": roster.load_dimension,
    "broadcast_lookup": roster.broadcast_lookup,
    "file_lookup": roster.file_lookup,
    # course orders
    "tumbling_sum": courses.tumbling_sum,
    "sliding_sum": courses.sliding_sum,
    "window_sum_keep_first": courses.window_sum_keep_first,
    "window_all_sum": courses.window_all_sum,
    "window_all_avg": courses.window_all_avg,
    "window_all_process": courses.window_all_process,
    "title_top_n_hourly": courses.title_top_n_hourly,
    "user_running_revenue": courses.user_running_revenue,
    # word feeds
    "tokenize": words.tokenize_query,
    "word_count": words.word_count,
    "word_count_running": words.word_count_running,
    "count_trigger_sum": words.count_trigger_sum,
    "filter_regex": words.filter_regex,
    "map_prefix": words.map_prefix,
    "counted_text_write": words.counted_text_write,
    # caller-supplied functions
    "udf_map": functions.udf_map,
    "udtf_flat_map": functions.udtf_flat_map,
    "map_with_setup": functions.map_with_setup,
    "custom_reduce": functions.custom_reduce,
    "custom_aggregate": functions.custom_aggregate,
    "window_apply": functions.window_apply,
    "ordered_process": functions.ordered_process,
    "custom_sink": functions.custom_sink,
}


#: Queries over finished tables that give what a stream gives after all of its rows.
BATCH_FORMS = {
               }

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each query that SQL can state.

    The SQL reads the tables as views under their own names.
    """
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out | {name: out[stream] for name, stream in BATCH_FORMS.items()}

