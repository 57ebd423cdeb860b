"""Individual steps of the batch pipeline and data profiling, each runnable in isolation.

Use them to debug a dashboard metric by inspecting how a single step transforms the data.
"""
