SELECT member AS department FROM @dimension_members WHERE attribute = 'department'
