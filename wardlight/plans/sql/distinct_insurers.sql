SELECT member AS insurance_provider FROM @dimension_members WHERE attribute = 'insurance_provider'
