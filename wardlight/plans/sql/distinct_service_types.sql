SELECT member AS service_type FROM @dimension_members WHERE attribute = 'service_type'
