"""Compute daily app rewards and weekly payments from a ledger of token transfers with Spark."""

from tallymill.policy import DEFAULT_POLICY, Policy, Tier
from tallymill.session import build_session
from tallymill.sources.inputs import Inputs
from tallymill.sources.warehouse import Warehouse

__all__ = ["DEFAULT_POLICY", "Inputs", "Policy", "Tier", "Warehouse", "build_session"]
