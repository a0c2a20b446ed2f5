"""Parameters of the monitor, with the values the top-up log uses."""

from __future__ import annotations

from dataclasses import dataclass

# Service names that mark the two message kinds, matched exactly (case-sensitive).
NOTICE_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"

# Result code that means success; every other code is a failure.
SUCCESS_CODE = "0000"

# Name given to a province code that the province file does not list ("unknown province").
UNKNOWN_PROVINCE = "未知省份"

# Consumer group whose positions the monitor reads and writes.
DEFAULT_GROUP = "rt-monitor"


@dataclass(frozen=True)
class MonitorConfig:
    """Settings shared by batch and streaming jobs.

    ``top_provinces`` and ``top_failing`` are the k of the two rankings;
    ``max_records_per_partition`` bounds a micro-batch (3 s at 10,000 records/s).
    """

    notice_service: str = NOTICE_SERVICE
    request_service: str = REQUEST_SERVICE
    success_code: str = SUCCESS_CODE
    unknown_province: str = UNKNOWN_PROVINCE
    group_id: str = DEFAULT_GROUP
    top_provinces: int = 10
    top_failing: int = 3
    trigger_interval: str = "3 seconds"
    max_records_per_partition: int = 30_000
    # Largest dimension the jobs agree to broadcast; beyond it a shuffle join is used.
    broadcast_row_limit: int = 100_000
