"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a configured writer. Start it with any trigger, or
pass it to ``arrivals.process_available_data``. The checkpoint is stored inside the output table's
directory, so the job resumes from that table's last write. As in ``faultline.plans``, each job has
a ``(spark, data_dir)`` entry point that runs it on a data folder, here by replaying a stored table
in arrival order.

Jobs keyed on the input's own columns use Spark's state store and watermarks. Jobs that need the
sensor map pre-aggregate each micro-batch by sensor before the join, which a stream-static join
can't do, and merge the result into their output table.
"""
