"""Tables maintained incrementally by Structured Streaming.

Data can arrive months late and must still be processed, so no job uses a watermark. Historical
state is kept in each job's stored table rather than in executor memory.
"""
