"""Reference SQL for queries whose result is fully determined.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over the landing tables
registered as views under their names, what the query of the same name
returns.  The SQL is an independent statement of the result (plain windows
over the whole table, DuckDB's own JSON functions and ``ASOF JOIN``) used to
test the Spark plans; it is not how the plans compute.
"""

from __future__ import annotations

from importlib import resources


# Continuous jobs whose final result equals a batch query's result.
SAME_RESULT_AS = {
    "vehicle_tag_stream_ingest": "vehicle_tag_ingest",
    "chat_message_stream_ingest": "chat_message_ingest",
    "running_word_count_stream": "running_word_count",
    "threshold_alerts_stream": "threshold_alerts",
    "windowed_word_count_stream": "windowed_word_count",
    "dictionary_change_stream": "dictionary_change_feed",
    "code_lookup_stream": "code_lookup_keyed",
    "code_lookup_mixed_feed_stream": "code_lookup_mixed_feed",
    "tick_late_data_stream": "tick_late_data_windows",
    "hourly_line_archive_stream": "hourly_line_archive",
    "word_count_fanout_stream": "word_count_fanout",
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    f = resources.files("eventide.plans").joinpath("sql", f"{SAME_RESULT_AS.get(name, name)}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def queries_with_reference() -> list[str]:
    d = resources.files("eventide.plans").joinpath("sql")
    own = {p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql")}
    return sorted(own | {k for k, v in SAME_RESULT_AS.items() if v in own})
