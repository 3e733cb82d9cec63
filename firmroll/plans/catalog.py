"""Catalog of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmroll.plans import (
    audits,
    curation,
    history,
    imports,
    learning,
    linkage,
    profiles,
    segments,
    snapshots,
    stages,
    streams,
    tagging,
)

_PLAN_MODULES = (
    snapshots,
    imports,
    profiles,
    tagging,
    stages,
    audits,
    history,
    curation,
    segments,
    linkage,
    learning,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
