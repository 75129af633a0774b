"""Domain constants and the tariff."""

from __future__ import annotations

from dataclasses import dataclass

# The four camera statuses that drive the state machine; any other text is ignored.
ENTERING = "ENTERING"
PARKED = "PARKED"
MOVING = "MOVING"
EXITING = "EXITING"
KNOWN_STATUSES = (ENTERING, PARKED, MOVING, EXITING)

# Result actions emitted by the state machine and the minute ticks.
VEHICLE_ENTERED = "vehicle_entered"
VEHICLE_PARKED = "vehicle_parked"
PARKING_UPDATED = "parking_updated"
PERIODIC_UPDATE = "periodic_update"
VEHICLE_MOVING = "vehicle_moving"
VEHICLE_EXITING = "vehicle_exiting"
# Actions that put a vehicle (back) into the PARKED state on a board.
PARKING_ACTIONS = (VEHICLE_PARKED, PARKING_UPDATED, PERIODIC_UPDATE)

# Result event types; only these two change a board.
VEHICLE_EVENT = "vehicle_event"
TIMER_EVENT = "timer_event"

# Cameras print local wall-clock time with no zone; the lot is at UTC+07:00.
LOCAL_OFFSET = "+07:00"
LOCAL_OFFSET_SECONDS = 7 * 3600

# Epoch seconds accepted as-is: years 2000 up to (not including) 2100.
EPOCH_MIN = 946684800
EPOCH_END = 4102444800

# Text layout of the camera's local time string.
LOCAL_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Tariff:
    """Price per started block of parking time."""

    block_seconds: int = 600
    block_price: int = 10000


DEFAULT_TARIFF = Tariff()
