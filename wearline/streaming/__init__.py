"""Streaming jobs that update stored tables incrementally.

Messages can arrive days late and be corrected at any time, so these jobs use no watermark. After every micro-batch,
each table matches the result of a batch job over all input so far, regardless of micro-batch order and size.

Each job has two entry points. A builder such as ``upsert_readings`` takes streaming DataFrames from any source
and returns an unstarted :class:`~wearline.streaming.runtime.StreamJob`. The matching ``stream_*`` function runs
that job on a folder of tables and returns the stored result. Calling it again with the same ``output_dir``
resumes from the last checkpoint.
"""
