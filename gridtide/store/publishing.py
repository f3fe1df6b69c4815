"""Register a store's tables and views in Spark sessions and keep them up to date.

Each view is registered twice: as a temp view in the publishing session, and as `global_temp.<name>`
for every session of the application. Neither requires a metastore or a server.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gridtide.market import Market

# Builds a store's views for a given session and market, keyed by view name.
ViewBuilder = Callable[[SparkSession, Market], dict[str, DataFrame]]


@dataclass
class _ViewRegistry:
    """Tracks the store root and market for each session's temp views and each global prefix."""

    own: WeakKeyDictionary[SparkSession, tuple[str, Market]] = field(
        default_factory=WeakKeyDictionary
    )
    shared: dict[str, tuple[str, Market]] = field(default_factory=dict)


_registries: WeakKeyDictionary[SparkContext, _ViewRegistry] = WeakKeyDictionary()
_registry_lock = RLock()


def global_view_name(spark: SparkSession, view: str, prefix: str = "") -> str:
    """Return the qualified global temp view name of a published table or view."""
    return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{prefix}{view}"


def publish(
    spark: SparkSession, root: str, market: Market, prefix: str, builder: ViewBuilder
) -> None:
    """Register a store's views, replacing any existing views with the same names."""
    views = builder(spark, market)
    with _registry_lock:
        for name, df in views.items():
            df.createOrReplaceGlobalTempView(prefix + name)
            df.createOrReplaceTempView(name)
        registry = _registries.setdefault(spark.sparkContext, _ViewRegistry())
        registry.own[spark] = registry.shared[prefix] = root, market


def refresh_published_views(
    spark: SparkSession, root: str, builder: ViewBuilder
) -> None:
    """Re-register the views that any session of the application has published for a store."""
    view_cache = {}

    def get_views(session: SparkSession, market: Market) -> dict[str, DataFrame]:
        if (session, market) not in view_cache:
            view_cache[session, market] = builder(session, market)
        return view_cache[session, market]

    with _registry_lock:
        registry = _registries.get(spark.sparkContext, _ViewRegistry())
        for session, (registered_root, market) in registry.own.items():
            if registered_root == root:
                for name, df in get_views(session, market).items():
                    df.createOrReplaceTempView(name)
        for prefix, (registered_root, market) in registry.shared.items():
            if registered_root == root:
                for name, df in get_views(spark, market).items():
                    df.createOrReplaceGlobalTempView(prefix + name)
