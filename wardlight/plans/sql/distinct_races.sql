SELECT member AS race FROM @dimension_members WHERE attribute = 'race'
