"""A lease-based lock that allows one writer at a time per lake table."""

import contextlib
import threading
from collections.abc import Iterator

from pyspark.sql import SparkSession

from wastelens.sources import storage
from wastelens.sources.lake import Lake

LEASE_SECONDS = 300.0


class TableBusyError(RuntimeError):
    """Raised when another run holds the table's write lock."""


@contextlib.contextmanager
def sole_writer(
    spark: SparkSession, lake: Lake, table: str, lease: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the table's write lock for the duration of the ``with`` block, or raise ``TableBusyError``.

    A run writes its own lock file before checking for others, which also works on object stores without
    atomic file creation. A heartbeat thread renews the lock while the run is alive, so the lock of a killed
    run expires after ``lease`` seconds.
    """
    lock_folder = lake.state(table, "claims")
    stop_event = threading.Event()

    def renew_lease(lock_name: str) -> None:
        while not stop_event.wait(lease / 4):
            storage.write_text(spark, f"{lock_folder}/{lock_name}", "")

    with storage.transient_file(spark, lock_folder) as own_lock:
        lock_mtimes = storage.list_folder(spark, lock_folder)
        now = lock_mtimes.pop(own_lock)
        if any(now - renewed_at < lease for renewed_at in lock_mtimes.values()):
            raise TableBusyError(
                f"Another run holds {table}; its claim is in {lock_folder}"
            )
        heartbeat = threading.Thread(target=renew_lease, args=[own_lock], daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
