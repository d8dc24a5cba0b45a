"""Load routes and the jobs built from them.

``load`` composes the operators into :func:`run_load`; ``options`` turns the
loader's command lines into validated options; the ``*_jobs`` modules hold one
function per job, each taking the session and the folder of input tables.
"""
