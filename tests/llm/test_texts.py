"""Helpers that all text operators share."""

import subprocess
import sys

HELD = """
import os, numpy as np
from eventide.llm.texts import release_memory
held = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
arrays = [np.ones(100_000, dtype=np.uint8) for _ in range(2000)]
last = arrays[-1]  # keeps the memory below it from being given back
del arrays
before = held()
release_memory()
print(before - held())
"""


def test_freed_arrays_go_back_to_the_system():
    run = subprocess.run([sys.executable, "-c", HELD], capture_output=True, text=True, check=True)
    assert float(run.stdout) > 150
