"""Releases: landing, bronze, silver and gold of one refresh, published together.

A refresh writes its layers to a folder of its own, which no reader looks at.
Publishing creates one small file, named by the release's number, that says
where this folder is.  The file appears whole or not at all, and the release
with the greatest number is the current one.  So all four layers change at once,
a refresh that stops anywhere leaves the last release current, and earlier
releases stay as they were.

    releases.publish(spark, store, lambda paths: refresh.full_refresh(spark, pages, paths))
    gold = layers.read_gold(spark, releases.current(spark, store).paths.gold)
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hopline import session as S
from hopline.plans.landing import EmptyLandingError
from hopline.plans.refresh import LAYERS, LayerPaths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    number: int
    paths: LayerPaths


def published(spark: SparkSession, store: str) -> list[int]:
    """Numbers of all releases, ascending."""
    return sorted(int(name) for name in S.list_names(spark, f"{store}/published"))


def release(spark: SparkSession, store: str, number: int) -> Release:
    """The release of that number; ``KeyError`` if there is none."""
    folder = S.read_text(spark, f"{store}/published/{number}")
    if folder is None:
        raise KeyError(f"{store} has no release {number}")
    return Release(number, LayerPaths.under(f"{store}/{folder}"))


def current(spark: SparkSession, store: str) -> Release | None:
    """The latest release, None before the first.  Readers of several layers
    call this once and read all of them from its paths."""
    numbers = published(spark, store)
    return release(spark, store, numbers[-1]) if numbers else None


def publish(spark: SparkSession, store: str, build: Callable[[LayerPaths], object]) -> Release | None:
    """Let ``build`` write all four layers to new folders and make them current.

    Returns None, and leaves the current release as it is, if ``build`` found no
    record to land.  Any other error passes on, with the same effect."""
    folder = f"layers/{uuid.uuid4().hex}"
    paths = LayerPaths.under(f"{store}/{folder}")
    try:
        build(paths)
    except EmptyLandingError:
        log.warning("nothing landed; %s keeps its current release", store)
        return None
    missing = [layer for layer in LAYERS if not S.path_exists(spark, paths.of(layer))]
    if missing:
        raise FileNotFoundError(f"the refresh wrote no {', '.join(missing)}; nothing is published")
    while True:
        number = max(published(spark, store), default=0) + 1
        if S.create_marker(spark, f"{store}/published/{number}", folder):
            return Release(number, paths)
