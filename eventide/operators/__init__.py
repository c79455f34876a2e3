"""DataFrame-to-DataFrame operators.

``decode``        payload decoders with a rejection reason per row
``windows``       tumbling windows, sums, roll-ups and counts on epoch milliseconds
``streaks``       runs of consecutive active windows per key
``count_window``  consecutive groups of ``n`` rows per key
``patterns``      "a then b" pairs and contiguous repetitions
``lateness``      record-by-record late-data rule for event-time windows
``routing``       labels per row and one output per label
``iterate``       iterate a step until a condition holds
``ordered``       chunked row numbers, neighbours and running maxima shared by the above
"""
