"""A synthetic delivery of nine visits, small enough to verify by hand.

Visit 6 has an invalid date, 7 an unknown department and an out-of-range score, 8 an unparseable
cost and no discharge date, and 9 an unknown patient. Providers 1 and 3 share a name.
"""

from wardlight.schema import TABLES

_ROWS = {
    "cities.csv": ["1,Northgate,North", "2,Millbrook,North", "3,Southby,South"],
    "departments.csv": ["1,Cardiology", "2,Neurology", "3,Oncology"],
    "diagnoses.csv": ["1,Asthma", "2,Fracture", "3,Migraine", "4,Sprain"],
    "procedures.csv": ["1,Scan", "2,Blood test"],
    "insurance.csv": ["1,Alder", "2,Birch"],
    "providers.csv": [
        "1,Provider A,Female,Northland,41,a.png",
        "2,Provider B,Male,Southland,52,b.png",
        "3,Provider A,Male,Northland,38,c.png",
    ],
    "patients.csv": [
        "1,Patient 1,Female,29,1,Group A",
        "2,Patient 2,Male,30,3,Group B",
        "3,Patient 3,Female,N/A,9,Group A",
        "4,Patient 4,Male,17,2,Group B",
        "5,Patient 5,Female,63,1,Group C",
    ],
    "visits.csv": [
        "1/31/2024,1,1,1,1,1,1,Outpatient,200,49,2/14/2024,4,Clinic,No,Paid,,,N/A,100.00,0",
        (
            "1/15/2024,1,1,1,2,1,1,Inpatient,200,50,,5,Self,Yes,Pending,"
            "1/18/2024,1/15/2024,Ward,100.01,30"
        ),
        "2/1/2024,2,2,2,3,2,1,Inpatient,400,99,,3,Clinic,No,Paid,2/3/2024,2/1/2024,Bay,100.01,50",
        "4/10/2024,1,2,1,4,2,2,Inpatient,1000,1,,3,Self,Yes,Paid,4/15/2024,4/10/2024,Ward,,30",
        "5/5/2024,2,3,2,1,1,2,Emergency,251,0,,1,Ambulance,Yes,Pending,,,N/A,50,0",
        "2/30/2024,3,3,2,2,1,2,Outpatient,200,50,,2,Self,No,Paid,,,,N/A,0",
        "1/2/2025,3,3,9,3,2,2,Outpatient,450,50,,300,Clinic,No,Paid,,,N/A,,0",
        "2/3/2025,4,3,1,4,2,2,Inpatient,300,abc,,2,Self,No,Paid,,2/3/2025,Ward,,30",
        "3/4/2025,9,3,2,4,1,2,Outpatient,750,0,,2,Clinic,No,Paid,,,N/A,,0",
    ],
}

DELIVERY = {
    table.file_name: [",".join(table.file_fields), *_ROWS[table.file_name]]
    for table in TABLES
}
