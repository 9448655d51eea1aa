"""Business constants shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

HIGH, MEDIUM, LOW = LEVELS = ("HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class Thresholds:
    """Congestion thresholds. A level applies if speed (km/h) or speed ratio is below its limit."""

    high_speed: float = 12.0
    high_ratio: float = 0.6
    medium_speed: float = 20.0
    medium_ratio: float = 0.8

    def __post_init__(self) -> None:
        if self.high_speed > self.medium_speed or self.high_ratio > self.medium_ratio:
            raise ValueError(
                f"the HIGH limits must not exceed the MEDIUM limits: {self}"
            )


THRESHOLDS = Thresholds()

# Speeds outside this range are feed errors.
PLAUSIBLE_KMH = (0.0, 200.0)

# Decimal places of the published speed ratio.
RATIO_DECIMALS = 3

# Estimated vehicle counts on an empty road and at a standstill.
MIN_VEHICLES = 50
MAX_VEHICLES = 500

# Map dot style per level: (red, green, blue, radius in metres).
DOT_STYLES = {
    HIGH: (220, 50, 50, 550),
    MEDIUM: (255, 165, 0, 400),
    LOW: (40, 180, 80, 280),
}
UNKNOWN_DOT_STYLE = (128, 128, 128, 400)

# Two locations are neighbours when their HIGH-level map dots touch.
NEIGHBOUR_METRES = 2 * DOT_STYLES[HIGH][3]

# The dashboard's refresh interval and the number of points in its trend chart.
TICK_SECONDS = 10
TREND_POINTS = 30

# Readings older than this are stale.
STALE_SECONDS = 3600

# Maximum delay from event time to topic arrival for a message to count as on time.
ON_TIME_SECONDS = 600
