"""Operators that turn a raw text corpus into training data for language models.

All operators take DataFrames. Those that add columns preserve the input columns, overwriting any
that share a name with an output column. ``jobs`` runs each operator on a data directory's tables.

Executor-side code is serialized with the tasks, so executors do not need this package installed.
"""

import sys

from caremill.session import ship_module_to_executors

ship_module_to_executors(sys.modules[__name__])
