"""Parking-lot analytics on Spark.

Camera events (a vehicle ENTERING, PARKED, MOVING or EXITING at a slot) are
decoded, validated and run through a per-vehicle state machine that prices
each visit in started ten-minute blocks.  The result changelog feeds slot
boards, receipts, occupancy and revenue reports.  Every operator is a
``DataFrame -> DataFrame`` function; the streaming jobs apply the same rules
with keyed state.
"""

from lotwise.config import Tariff, DEFAULT_TARIFF

__all__ = ["Tariff", "DEFAULT_TARIFF"]
