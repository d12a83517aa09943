"""Registry of all lake tables and of the named queries that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playlake.analytics import queries as analytics
from playlake.analytics.artists import LISTENER_SKETCHES
from playlake.maintenance import queries as maintenance
from playlake.maintenance.retention import PLAY_ARCHIVE
from playlake.maintenance.upserts import USER_PROFILES
from playlake.models import queries as models
from playlake.plans import queries as plans
from playlake.plans import steps
from playlake.plans.conformed import FACT_SONGPLAYS_WIDE
from playlake.plans.reactions import FACT_SONG_REACTIONS
from playlake.quality import queries as quality
from playlake.schemas import (
    DIM_TIME,
    ERASED_USERS,
    PENDING_PLAYS,
    RETENTION_CUTOFFS,
    STAR_TABLES,
    Table,
)
from playlake.sources.lake import Lake
from playlake.streaming import queries as streaming
from playlake.streaming.attribution import ADVERTS_HEARD, UPGRADE_ATTRIBUTIONS
from playlake.streaming.ingest import LANDED_LOG, REJECTED_LINES
from playlake.streaming.sessions import LISTENING_SESSIONS
from playlake.streaming.totals import HOURLY_ACTIVITY, RECENT_USER_TOTALS, USER_TOTALS
from playlake.streaming.trending import TRENDING_TITLE_SLOTS, TRENDING_TITLES

TABLES = (
    *STAR_TABLES,
    PENDING_PLAYS,
    USER_PROFILES,
    ERASED_USERS,
    RETENTION_CUTOFFS,
    PLAY_ARCHIVE,
    FACT_SONGPLAYS_WIDE,
    FACT_SONG_REACTIONS,
    LISTENER_SKETCHES,
    LANDED_LOG,
    REJECTED_LINES,
    USER_TOTALS,
    RECENT_USER_TOTALS,
    HOURLY_ACTIVITY,
    TRENDING_TITLES,
    TRENDING_TITLE_SLOTS,
    LISTENING_SESSIONS,
    UPGRADE_ATTRIBUTIONS,
    ADVERTS_HEARD,
)

# Each query takes a SparkSession and a data directory, followed by its own optional parameters.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, steps, maintenance, quality, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's optional parameters, mapped to their default values."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
