"""Structured Streaming versions of the feed jobs.

Each job reads a table folder as a file stream, keeps what must survive a
restart (read progress, seen ids, first sightings) in its checkpoint, and
writes through Spark's exactly-once file sink.  Running a job again with the
same checkpoint resumes where it stopped and adds nothing twice.
"""
