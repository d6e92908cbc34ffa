SELECT member AS diagnosis FROM @dimension_members WHERE attribute = 'diagnosis'
