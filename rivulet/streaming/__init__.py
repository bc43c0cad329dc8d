"""Stream runners, idempotent per-batch sinks and the streaming jobs.

Every streaming job keeps its checkpoint, outputs and ledger in one folder of
its own, ``out_dir``. By default that is a fresh folder below the shared work
root; passing the ``out_dir`` of an earlier run of the same job resumes that
run from its checkpoint. A job only ever replaces the per-batch folders it
wrote itself.
"""
