"""A bounded memory for values of words, most of which occur once and a few all the time."""

from __future__ import annotations


class RecentValues(dict):
    """Works a key's value out when it is first asked for and keeps the values in recent use.

    Once ``GENERATION`` values are held they become the older generation, and the one before is
    dropped; a value found there moves on. So frequent words stay, whatever the text's length.
    """

    GENERATION = 75_000
    #: Longer keys are worked out every time.
    LONGEST = 100

    def __init__(self) -> None:
        super().__init__()
        self._older: dict = {}

    def work_out(self, key: str):
        raise NotImplementedError

    def __missing__(self, key: str):
        value = self._older.get(key)
        if value is None:
            value = self.work_out(key)
            if len(key) > self.LONGEST:
                return value
        if len(self) >= self.GENERATION:
            self._older = self.copy()
            self.clear()
        self[key] = value
        return value
