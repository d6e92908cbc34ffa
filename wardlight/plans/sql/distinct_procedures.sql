SELECT member AS procedure_name FROM @dimension_members WHERE attribute = 'procedure_name'
