"""Jobs with side effects: running user-supplied SQL or programs, and keeping tables up to date.

Reruns never duplicate rows. Tables are updated; an output directory is overwritten only on request.
"""
