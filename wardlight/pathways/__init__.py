"""Longitudinal analyses of patient visits.

Patients are identified by ``patient_id``. Unknown ids and the shared walk-in record are treated
like any other patient. That record can account for a large share of all visits, so queries
pre-aggregate a patient's visits by calendar period or split them into blocks before sorting them
in a single task.
"""
