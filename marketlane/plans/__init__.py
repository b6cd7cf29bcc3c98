"""The jobs: one function per query, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
