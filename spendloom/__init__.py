"""Cloud and container-cluster cost analytics on Apache Spark."""

from spendloom.session import build_session
from spendloom.sources.inputs import Inputs
from spendloom.sources.scope import Scope
from spendloom.sources.scratch import scratch_space
from spendloom.sources.warehouse import Warehouse

__all__ = ["Inputs", "Scope", "Warehouse", "build_session", "scratch_space"]
