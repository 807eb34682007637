"""Job entry points that read from sources and write to sinks.

Every job returns its main result, read back from its output. Streaming jobs share these
arguments:

``source``
    The directory (or topic) to monitor for new input.
``output``
    The root directory for the job's output tables.
``checkpoint``
    The checkpoint location. It is tied to one ``output``; reuse both or neither.
``every``
    A trigger interval such as ``"10 seconds"`` to run until stopped. If omitted, the job processes
    the available input and returns.
``end_of_input``
    Marks the input as complete, so that open windows and pending alerts are flushed.

Rejected rows are stored alongside the result: malformed rows in ``quarantine``, rows behind the
watermark in ``late``, and rows that arrive after a higher ``seq`` in ``out_of_order``.
"""
