"""Model clients called from executors.

A backend is created on the executor by a picklable factory (a class or a
function with no arguments), once per task, and then called with a batch of
inputs.  Chat backends implement ``complete(prompts) -> [(reply, error)]``;
embedding backends implement ``embed(texts) -> [(vector, error)]``.  Errors
are returned per input, never raised, so one bad call never stops a job.
"""
