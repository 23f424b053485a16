"""Jobs: compose operators over the lake's input tables found in one folder.

``RUN_TS`` is the default run clock of the jobs: the evening run of the
default run date.  A scheduled run passes its own ``run_ts``; with the
default, re-running a job on the same input gives identical rows.
"""

RUN_TS = "2026-03-02 18:00:00"
