"""Reusable DataFrame operators shared by the plans."""

from exchflow.operators.dedup import distinct_copies, latest_per_key
from exchflow.operators.keys import number_new_keys
from exchflow.operators.series import islands, previous_in_series

__all__ = [
    "distinct_copies",
    "latest_per_key",
    "number_new_keys",
    "islands",
    "previous_in_series",
]
