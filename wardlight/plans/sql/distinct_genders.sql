SELECT member AS gender FROM @dimension_members WHERE attribute = 'gender'
