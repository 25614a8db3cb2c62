"""Measure the peak memory allocated by Python and NumPy during a call."""

import tracemalloc


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
