"""The jobs that users run.

Each takes a session and a data folder and returns a DataFrame. Those that publish files also take a
results folder. Every public function of these modules is a command of `python -m shelfshift`.
"""
