"""Temporary views that refresh whenever any writer in this process commits to the underlying stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# (session ID, view name) -> (session, URI of the underlying table).
_tracked_views: dict[tuple[str, str], tuple[SparkSession, str]] = {}
# (session ID, view name) -> callbacks that rebuild the view's dependents when it changes.
_listeners: dict[tuple[str, str], set[Callable[[SparkSession], None]]] = {}


def register_tracked_view(df: DataFrame, name: str, table_uri: str) -> None:
    """Register the DataFrame as a temporary view that switches to the table at ``table_uri`` once that table changes."""
    _replace_view(df, name)
    _tracked_views[_view_key(df.sparkSession, name)] = df.sparkSession, table_uri


def refresh_views(
    spark: SparkSession, table_uri: str, read_table: Callable[[SparkSession], DataFrame]
) -> None:
    """Refresh a table's views to its latest snapshot in every session of the application."""
    for (_, name), (session, tracked_uri) in list(_tracked_views.items()):
        if tracked_uri == table_uri and session.sparkContext is spark.sparkContext:
            _replace_view(read_table(session), name)


def add_view_listener(
    spark: SparkSession, name: str, listener: Callable[[SparkSession], None]
) -> None:
    """Register a callback to run whenever the named view is replaced in this session."""
    _listeners.setdefault(_view_key(spark, name), set()).add(listener)


def _replace_view(df: DataFrame, name: str) -> None:
    df.createOrReplaceTempView(name)
    for listener in _listeners.get(_view_key(df.sparkSession, name), ()):
        listener(df.sparkSession)


def _view_key(spark: SparkSession, name: str) -> tuple[str, str]:
    return spark._jsparkSession.sessionUUID(), name
