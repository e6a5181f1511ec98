"""Streaming jobs that keep store tables up to date as input arrives.

None of the jobs uses a watermark. State merges are order-independent, so late rows are included
and the result does not depend on how the input was batched.
"""
