"""Decode GTFS Realtime messages into their standard JSON form.

A message of the binary format is a row of fields, each a number, a wire type and a value. The tables
below name the fields of the published format by number. Fields and enum values that they lack are left out of
the result, but have to be well-formed: a message that breaks off, or lacks a required field, raises ``ValueError``.
"""

from __future__ import annotations

import json
import struct
from typing import Any

# Per message: field number, JSON name, and type; "*" marks a repeated field and "!" a required one. Names with a capital are messages or enums.
FIELDS = {
    "FeedMessage": "1 header! FeedHeader, 2 entity* FeedEntity",
    "FeedHeader": "1 gtfsRealtimeVersion! string, 2 incrementality Incrementality, 3 timestamp uint64, 4 feedVersion string",
    "FeedEntity": "1 id! string, 2 isDeleted bool, 3 tripUpdate TripUpdate, 4 vehicle VehiclePosition, 5 alert Alert",
    "TripUpdate": "1 trip! TripDescriptor, 2 stopTimeUpdate* StopTimeUpdate, 3 vehicle VehicleDescriptor, 4 timestamp uint64, 5 delay int32",
    "StopTimeUpdate": "1 stopSequence uint32, 2 arrival StopTimeEvent, 3 departure StopTimeEvent, 4 stopId string, "
                      "5 scheduleRelationship StopRelationship, 7 departureOccupancyStatus OccupancyStatus",
    "StopTimeEvent": "1 delay int32, 2 time int64, 3 uncertainty int32, 4 scheduledTime int64",
    "VehiclePosition": "1 trip TripDescriptor, 2 position Position, 3 currentStopSequence uint32, 4 currentStatus VehicleStopStatus, "
                       "5 timestamp uint64, 6 congestionLevel CongestionLevel, 7 stopId string, 8 vehicle VehicleDescriptor, "
                       "9 occupancyStatus OccupancyStatus, 10 occupancyPercentage uint32",
    "Position": "1 latitude! float, 2 longitude! float, 3 bearing float, 4 odometer double, 5 speed float",
    "TripDescriptor": "1 tripId string, 2 startTime string, 3 startDate string, 4 scheduleRelationship TripRelationship, 5 routeId string, "
                      "6 directionId uint32",
    "VehicleDescriptor": "1 id string, 2 label string, 3 licensePlate string, 4 wheelchairAccessible WheelchairAccessible",
    "Alert": "1 activePeriod* TimeRange, 5 informedEntity* EntitySelector, 6 cause Cause, 7 effect Effect, 8 url TranslatedString, "
             "10 headerText TranslatedString, 11 descriptionText TranslatedString, 12 ttsHeaderText TranslatedString, "
             "13 ttsDescriptionText TranslatedString, 14 severityLevel SeverityLevel",
    "TimeRange": "1 start uint64, 2 end uint64",
    "EntitySelector": "1 agencyId string, 2 routeId string, 3 routeType int32, 4 trip TripDescriptor, 5 stopId string, 6 directionId uint32",
    "TranslatedString": "1 translation* Translation",
    "Translation": "1 text! string, 2 language string",
}
# The published enum values; those of an enum are numbered from its first number.
ENUMS = {
    "Incrementality": (0, "FULL_DATASET DIFFERENTIAL"),
    "StopRelationship": (0, "SCHEDULED SKIPPED NO_DATA UNSCHEDULED"),
    "TripRelationship": (0, "SCHEDULED ADDED UNSCHEDULED CANCELED - REPLACEMENT DUPLICATED DELETED NEW"),
    "VehicleStopStatus": (0, "INCOMING_AT STOPPED_AT IN_TRANSIT_TO"),
    "CongestionLevel": (0, "UNKNOWN_CONGESTION_LEVEL RUNNING_SMOOTHLY STOP_AND_GO CONGESTION SEVERE_CONGESTION"),
    "OccupancyStatus": (0, "EMPTY MANY_SEATS_AVAILABLE FEW_SEATS_AVAILABLE STANDING_ROOM_ONLY CRUSHED_STANDING_ROOM_ONLY FULL "
                           "NOT_ACCEPTING_PASSENGERS NO_DATA_AVAILABLE NOT_BOARDABLE"),
    "WheelchairAccessible": (0, "NO_VALUE UNKNOWN WHEELCHAIR_ACCESSIBLE WHEELCHAIR_INACCESSIBLE"),
    "Cause": (1, "UNKNOWN_CAUSE OTHER_CAUSE TECHNICAL_PROBLEM STRIKE DEMONSTRATION ACCIDENT HOLIDAY WEATHER MAINTENANCE CONSTRUCTION "
                 "POLICE_ACTIVITY MEDICAL_EMERGENCY"),
    "Effect": (1, "NO_SERVICE REDUCED_SERVICE SIGNIFICANT_DELAYS DETOUR ADDITIONAL_SERVICE MODIFIED_SERVICE OTHER_EFFECT UNKNOWN_EFFECT "
                  "STOP_MOVED NO_EFFECT ACCESSIBILITY_ISSUE"),
    "SeverityLevel": (1, "UNKNOWN_SEVERITY INFO WARNING SEVERE"),
}
ENUM_NAMES = {enum: {first + k: name for k, name in enumerate(names.split()) if name != "-"} for enum, (first, names) in ENUMS.items()}
MESSAGES = {
    message: {int(number): (name.rstrip("*!"), kind, "*" in name) for number, name, kind in (field.split() for field in fields.split(", "))}
    for message, fields in FIELDS.items()
}
REQUIRED = {message: [field.split()[1][:-1] for field in fields.split(", ") if "!" in field] for message, fields in FIELDS.items()}
VARINT, FIXED64, BYTES, FIXED32 = 0, 1, 2, 5
WIRE = {"string": BYTES, "float": FIXED32, "double": FIXED64} | dict.fromkeys(MESSAGES, BYTES)


def read_varint(data: bytes, at: int, end: int) -> tuple[int, int]:
    """The number at ``at`` and the place behind it."""
    value = shift = 0
    while at < end and shift < 70:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value & 0xFFFFFFFFFFFFFFFF, at
        shift += 7
    raise ValueError("message breaks off in a number")


def number_value(kind: str, value: int) -> Any:
    """A number in the JSON form of its type; None for an enum value without a name."""
    if kind in ENUM_NAMES:
        return ENUM_NAMES[kind].get(value)
    if kind == "bool":
        return value != 0
    if kind == "int32":
        value &= 0xFFFFFFFF
        return value - (1 << 32) if value >> 31 else value
    if kind == "uint32":
        return value & 0xFFFFFFFF
    return str(value - (1 << 64) if kind == "int64" and value >> 63 else value)


def decode_message(data: bytes, message: str = "FeedMessage", at: int = 0, end: int | None = None) -> dict[str, Any]:
    """The JSON form of the message between ``at`` and ``end``."""
    end = len(data) if end is None else end
    found: dict[str, Any] = {}
    while at < end:
        key, at = read_varint(data, at, end)
        name, kind, repeated = MESSAGES[message].get(key >> 3, (None, None, False))
        wire = key & 7
        if wire == VARINT:
            value, at = read_varint(data, at, end)
        elif wire in (BYTES, FIXED32, FIXED64):
            size = 4 if wire == FIXED32 else 8
            if wire == BYTES:
                size, at = read_varint(data, at, end)
            value, at = at, at + size
            if at > end:
                raise ValueError(f"message breaks off in {name or 'an unknown field'}")
        else:
            raise ValueError(f"unknown wire type {wire}")
        if key < 8:
            raise ValueError("field without a number")
        if name is None or WIRE.get(kind, VARINT) != wire:
            continue
        if wire == VARINT:
            value = number_value(kind, value)
        elif kind in MESSAGES:
            value = decode_message(data, kind, value, at)
        elif kind == "string":
            value = data[value:at].decode()
        elif kind == "float":
            value = float(f"{struct.unpack_from('<f', data, value)[0]:.8g}")
        else:
            value = struct.unpack_from("<d", data, value)[0]
        if repeated:
            found.setdefault(name, []).append(value)
        elif isinstance(value, dict):
            merge(found.setdefault(name, {}), value)
        elif value is not None:
            found[name] = value
    if missing := [name for name in REQUIRED[message] if name not in found]:
        raise ValueError(f"{message} lacks {', '.join(missing)}")
    return found


def merge(into: dict[str, Any], more: dict[str, Any]) -> None:
    """A single message that comes in several pieces is put together field by field."""
    for name, value in more.items():
        if isinstance(value, dict):
            merge(into.setdefault(name, {}), value)
        elif isinstance(value, list):
            into.setdefault(name, []).extend(value)
        else:
            into[name] = value


def compact_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
