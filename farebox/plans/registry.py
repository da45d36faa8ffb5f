"""Every job by name, for the command line and the tests: the public functions of the job modules."""

from __future__ import annotations

from inspect import getmembers, isfunction

from farebox.plans import analytics, bookings, exports, service, streams, trips, uploads

JOBS = {
    name: job
    for module in (analytics, uploads, bookings, trips, service, exports, streams)
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
