"""Small made-up snapshots for tests.

Every gateway, serial number and reading here is invented for the tests; values follow
the shape of a real gateway answer (devices keyed by id, envelope keys, one channel each).
"""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from pvlake.schemas import SNAPSHOT_TABLE

# Every field has a value of its own, so that a test sees two columns that were swapped.
BASE_READING = {
    "eid": 7001, "interval_type": 2, "endDate": 1000, "duration": 900, "flags": 42, "flags_hex": "0x2a",
    "joulesProduced": 81_234, "joulesUsed": 15, "acVoltageINmV": 231_417, "acCurrentInmA": 392, "acFrequencyINmHz": 49_983,
    "dcVoltageINmV": 36_205, "dcCurrentINmA": 2_518, "channelTemp": 31, "pwrConvErrSecs": 3, "pwrConvMaxErrCycles": 8,
    "leadingVArs": 21, "laggingVArs": 22, "l1NAcVoltageInmV": 115_001, "l2NAcVoltageInmV": 115_002, "l3NAcVoltageInmV": 115_003,
    "rssi": 64, "issi": 65,
}


def channel(created=1000, chan_eid=1, today=517, **reading):
    lr = copy.deepcopy(BASE_READING)
    lr["endDate"] = created
    for k, v in reading.items():
        if v is DROP:
            lr.pop(k, None)
        else:
            lr[k] = v
    return {"chanEid": chan_eid, "created": created, "wattHours": {"today": today}, "lastReading": lr}


class _Drop:
    pass


DROP = _Drop()


def device(sn="INV-A", dev_name="pcu", channels=None):
    return {"devName": dev_name, "sn": sn, "active": True, "modGone": False,
            "channels": [channel()] if channels is None else channels}


def payload(devices: dict, envelope: bool = True, **dumps) -> str:
    doc = dict(devices)
    if envelope:
        doc.update({"deviceCount": len(devices), "deviceDataLimit": 50})
    return json.dumps(doc, **dumps)


def snapshots(spark: SparkSession, rows) -> DataFrame:
    """rows: (source, file_name, payload) or (source, file_name, payload, landed_at epoch s)."""
    out = []
    for r in rows:
        landed = r[3] if len(r) > 3 else 2_000_000_000
        out.append((r[0], r[1], dt.datetime.fromtimestamp(landed, dt.timezone.utc), r[2]))
    return spark.createDataFrame(out, SNAPSHOT_TABLE)
