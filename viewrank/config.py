"""Default parameters of the page-view jobs.

60-second windows that advance every 10 seconds, the 10 best pages per
gender, a lateness grace of one day minus the window size, and a 60-second
emission hold.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class HoppingWindows:
    """Epoch-aligned hopping windows ``[start, start + size)`` every ``advance`` seconds."""

    size_seconds: int = 60
    advance_seconds: int = 10

    def __post_init__(self) -> None:
        if self.size_seconds <= 0 or self.advance_seconds <= 0:
            raise ValueError("window size and advance must be positive")
        if self.size_seconds % self.advance_seconds:
            raise ValueError("window size must be a multiple of the advance")

    @property
    def per_event(self) -> int:
        """Number of windows that contain any one instant."""
        return self.size_seconds // self.advance_seconds


# 60 s windows advancing every 10 s: six windows per view.
DEFAULT_WINDOWS = HoppingWindows(60, 10)
# Day-long windows advancing every four hours: also six windows per view.
DAILY_WINDOWS = HoppingWindows(86_400, 14_400)
# Whole-minute tumbling windows of the once-a-minute report.
MINUTE_WINDOWS = HoppingWindows(60, 60)

TOP_K = 10
# Windows accept late views until stream time passes their end by this much:
# one day minus the 60 s window size.
GRACE_SECONDS = 86_340
# Each (window, gender) ranking is held this long in stream time before it is sent.
HOLD_SECONDS = 60
# A viewer's next view starts a new visit after a pause of this length.
VISIT_GAP_SECONDS = 1800
# Micro-batches after which a running ranking folds the statistics of closed windows.
FOLD_EVERY = 100
# User changes may be logged this long after their time.
USERS_DELAY_SECONDS = 7200
# Relative standard error asked of approximate distinct counts. Of many large counts some lie several times
# as far off, and all of them should stay within 6%.
APPROX_RSD = 0.01
# Most input files that one micro-batch of a stream takes, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000
