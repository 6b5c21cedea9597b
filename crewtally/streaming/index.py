"""Registry of streaming jobs, keyed by name."""

from crewtally.streaming.driving import (
    DrivingSessionStream,
    SpeedFlagStream,
    SpeedingAlertStream,
)
from crewtally.streaming.earnings import AttendanceStream, WorkerBonusStream
from crewtally.streaming.tickets import (
    BranchSlaStream,
    TicketDedupStream,
    TicketStateStream,
)

STREAMS = {
    job.name: job
    for job in (
        AttendanceStream,
        BranchSlaStream,
        DrivingSessionStream,
        SpeedFlagStream,
        SpeedingAlertStream,
        TicketDedupStream,
        TicketStateStream,
        WorkerBonusStream,
    )
}
